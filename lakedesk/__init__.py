"""Spark-native intake and browsing of a lake of mixed landed files.

Files land in a landing folder, are routed by extension, parsed with a
declared schema per format (CSV, JSON lines, XML, paged documents), appended
to catalog tables and moved to per-format archive folders.  The browse side
offers inventories, previews, paging and catalog lookups as DataFrame
functions.  Every operator takes and returns DataFrames so Catalyst plans the
whole job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
