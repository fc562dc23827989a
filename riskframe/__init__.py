"""riskframe: Spark-native operators and jobs for motor-insurance risk analytics.

Operators are plain functions: ``DataFrame -> DataFrame`` in :mod:`riskframe.operators`,
``Column -> Column`` in :mod:`riskframe.functions`. Jobs that read a data folder and return
the result of one business question live in :mod:`riskframe.plans`; continuous versions of
some of them live in :mod:`riskframe.streaming`.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
