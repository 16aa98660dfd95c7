"""The named jobs. Each is a function of (spark, folder, ...) -> DataFrame
that reads the raw logs in ``folder`` and returns its result lazily."""
