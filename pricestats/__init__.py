"""pricestats: a Spark engine for periodic farm-input price surveys.

Raw price quotes go in; publishable market statistics come out.  Every stage is
a DataFrame transformation, and ``module`` and ``period`` are ordinary columns,
so one Spark job can process every survey module and any number of periods.
"""

__version__ = "0.1.0"
