"""sentiflow: message sentiment classification and word statistics on Spark.

The package is a set of DataFrame -> DataFrame functions and MLlib estimator
factories.  Text handling (`functions`), relational building blocks
(`operators`), file formats (`sources`), whole jobs (`plans`) and the
micro-batch fan-out (`streaming`) share the same column expressions, so batch
and streaming runs give the same answers.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
