"""meterflow: bulk DataFrame jobs for utility billing and assistant-credit metering.

Every operator is a pure function from Spark DataFrames to a DataFrame. Batch
operators are declared with built-in Spark expressions so Catalyst can prune,
push down and pick join strategies; the few order-dependent folds run as
sorted, streamed per-partition passes.
"""

__version__ = "0.1.0"
