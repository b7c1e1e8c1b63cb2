"""pasarlytics: customer analytics for multi-channel marketplace shops on Apache Spark.

The package turns raw Shopee, TikTok Shop and WhatsApp order exports into one
de-duplicated order table, derives recency / frequency / monetary (RFM)
features, clusters and names consumer segments, and reports on sales, repeat
purchasing, segment migration, voucher campaigns and business (B2B) accounts.

Layout:
  functions/  column expressions (money and time parsing, hashed ids, segment rules)
  sources/    table reads and writes, export-file decoding
  operators/  DataFrame-in, DataFrame-out building blocks
  plans/      whole jobs over a folder of tables, one function per report
  streaming/  Structured Streaming variants of the ingest and revenue jobs
"""

__version__ = "0.1.0"
