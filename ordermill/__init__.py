"""Purchase-order change data capture (CDC) on Spark: builds mirror tables and a golden table from a change feed."""

__version__ = "0.1.0"
