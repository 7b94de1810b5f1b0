"""editquiz: cold-start recommendation questionnaires mined from edit logs, on Spark.

Every stage is a DataFrame-to-DataFrame operator.  ``sources`` reads and
writes tables, ``functions`` holds column expressions (seeded hashes, vector
math), ``operators`` the filters, matrix, model and evaluation operators, and
``plans`` composes them into the jobs a data team runs: cleaning the log,
building the count matrix, fitting topics, writing the questionnaire and
evaluating it against baselines.  ``streaming`` keeps the same tables current
from a revision stream.
"""

__version__ = "0.1.0"
