"""Table operators (``DataFrame -> DataFrame``) built on Spark SQL."""
