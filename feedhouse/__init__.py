"""feedhouse: a Spark warehouse for social-listing data.

Fetched listing pages are flattened into dated increment files, conformed
into typed staging rows, merged into user and community dimensions,
appended to a post fact under dense surrogate keys and unified into an
author dimension; reports, audits and streams run over the same tables.
"""

__version__ = "0.1.0"
