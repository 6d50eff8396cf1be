"""ledgerlake: retail-banking analytics on Spark DataFrames.

The package takes a bank's raw operational tables (customers, accounts,
transactions, loans, branches, ...) through cleansing and quality scoring
into a star schema, and offers the bank's reports, fraud and churn
analytics, ledger posting, governance transforms and models as lazy
DataFrame operators.

Layout:
    sources/    readers and writers of the source tables, the feed parser
    functions/  reusable column expressions and distributed ranking helpers
    operators/  the analytic operators, pure DataFrame -> DataFrame
    plans/      ready-made jobs that read a table folder and run an operator
    streaming/  Structured Streaming forms of the feed load and postings
"""

import sys

from pyspark import cloudpickle

from ledgerlake.session import build_session, checkpoint_root

# Python code shipped to executors (ordered folds, forest scoring, forecast
# fits) is pickled by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "checkpoint_root"]
