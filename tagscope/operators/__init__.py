"""DataFrame -> DataFrame operators that the jobs in ``tagscope.plans``
compose with ``DataFrame.transform``."""
