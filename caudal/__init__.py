"""caudal: cash-movement ledger analytics on Apache Spark.

The package turns a treasury's ledger of cash movements (soles and dollars)
into daily, weekly and monthly net flow, running liquidity, product and
counterparty rankings, negative-flow alerts, data-quality findings and
report datasets.  Every operator is a function over Spark DataFrames built
from Spark's own expressions, so Catalyst plans and distributes the work.

Sub-packages:

- ``functions``: Column helpers (text clean-up, money, dates).
- ``sources``: readers for the stored ledger, the product catalogue and the
  landed movement lines.
- ``sinks``: dataset and CSV writers.
- ``operators``: reusable DataFrame operators (cleaning, validation, flows,
  windows over daily series, exact and approximate quantiles, sketches).
- ``plans``: the reports and jobs composed from the operators.
- ``streaming``: Structured Streaming versions of the landed-file jobs.
- ``jobs``: one function per job taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
