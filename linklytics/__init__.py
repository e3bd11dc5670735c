"""Link and click analytics on Spark.

The package turns the raw tables of a link-shortening service (link catalog,
redirect request log, click log and their side inputs) into catalog
snapshots, resolved redirects, enriched clicks, ranked reports and page
previews. Every operator is a function from DataFrames to a DataFrame built
from Spark's own expressions, so Catalyst plans, prunes and distributes the
work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
