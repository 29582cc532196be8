"""marquee: Spark DataFrame jobs for a movie-rating site and its side data.

The library answers the questions a small analytics team asks of rating,
catalog, viewer, survey, weather, shop, book-text, hero co-appearance and
web-access-log data.  Every job is a plain Spark DataFrame plan:

* ``marquee.sources``   read and write the raw layouts (delimited text,
  Latin-1 catalogs, quoted name files, JDBC tables, keyed and wide tables);
* ``marquee.functions`` reusable column expressions (tokenising, log-line
  parsing, unit conversion);
* ``marquee.operators`` DataFrame -> DataFrame operators (rating statistics,
  co-rating similarity, graph search, word counts, recommendations, ...);
* ``marquee.plans``     named jobs over a folder of tables, multi-step
  workflows and physical-planning helpers (size-checked broadcasts,
  reliable checkpoints);
* ``marquee.streaming`` Structured Streaming jobs over access logs.
"""

__version__ = "0.1.0"
