"""staywise: workforce-retention analytics on Apache Spark.

The package turns nested career profiles into one labelled feature row per
job, enriches the rows with school statistics and prior tenure, embeds job
titles and employer names with static word vectors, and trains and evaluates
a class-weighted logistic regression that predicts whether a hire stays at
least a year.  Every step is a DataFrame (or MLlib) transformation, so the
same code runs on a laptop and on a cluster.

Layout:

* ``sources``   – declared schemas and readers/writers for the input tables.
* ``functions`` – column expressions (duration parsing, tokenising, number
  normalisation, deterministic split hashing, HTML value extraction).
* ``operators`` – DataFrame -> DataFrame building blocks.
* ``plans``     – end-to-end jobs that read a folder of tables and compose
  the operators; each has the signature ``(spark, folder)``.
* ``streaming`` – the incremental school-statistics job.
"""

__version__ = "0.1.0"
