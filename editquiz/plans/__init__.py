"""Jobs composed from the operators.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame; the ``run_*`` functions in ``plans.jobs`` also write
their outputs and report what they did.
"""
