"""kvitto: Spark-native ELT and analytics for receipt-scanning rewards data.

Landed newline-delimited JSON documents (receipts, users, brands) become typed,
deduplicated bronze tables; receipts are flattened into a silver line-item
table; analyses, quality checks, profiles and incremental or streaming
refreshes run as DataFrame plans on top.
"""

__all__ = ["session", "schemas"]
