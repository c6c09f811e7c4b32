"""kilnflow: Spark-native ELT for raw feeds, archives and exports.

The library turns raw inputs (paged JSON feeds, zipped delimited extracts,
scraped exports) into typed, deduplicated, star-shaped tables, and checks
them for uniqueness, completeness and freshness.  Every model is a plain
function from DataFrames to a DataFrame, so Catalyst plans a whole chain of
models as one query.
"""

__version__ = "0.1.0"
