"""sentiflow: train and evaluate text classifiers on labelled tables and message logs with Spark.

The package is organised by what each piece of code works on:

* ``sources``   - reading and writing tables, split files, the message log and saved models
* ``functions`` - column expressions (tokens, payload validation, probabilities)
* ``operators`` - DataFrame-to-DataFrame building blocks (batching, scoring, metrics, ...)
* ``streaming`` - Structured Streaming jobs built from the operators
* ``plans``     - complete jobs that take ``(spark, tables_dir)`` and return a DataFrame
"""

__version__ = "0.1.0"
