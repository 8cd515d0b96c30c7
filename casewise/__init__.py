"""casewise: survey-microdata preparation, model training and scoring on Apache Spark.

The package turns coded questionnaire modules of a household health survey into labelled
master tables, trains and compares binary classifiers with Spark MLlib, evaluates stored
predictions as distributed tables, and scores scoring-service requests in batch or as a
Structured Streaming query.

Layout:

* ``functions``  column expressions: key cleaning, lenient number parsing, JSON fields.
* ``sources``    readers and writers: survey modules, master CSV folders, models, requests.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, labels, joins, sampling,
  metrics, models, scoring).
* ``plans``      end-to-end jobs over a folder of tables, one function per job.
* ``streaming``  the continuous request-scoring query.
"""

__version__ = "0.1.0"
