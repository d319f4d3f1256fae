"""duewatch: early payment default analytics for loan portfolios on Spark.

Flags first payment default, second payment default and never-pay loans
from monthly snapshots of three source systems and a daily delinquency
history, classifies each loan's risk, and publishes a consolidated report.
"""

from duewatch.config import RunConfig
from duewatch.plans.pipeline import STAGE_TABLES, EarlyDefaultRun
from duewatch.sources import Inputs, read_inputs

__all__ = ["RunConfig", "EarlyDefaultRun", "STAGE_TABLES", "Inputs", "read_inputs"]
