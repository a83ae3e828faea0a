"""Clean and analyse annual GDP panel data with PySpark."""

from macropanel.operators.cleaning import clean
from macropanel.plans.analyses import analyse_table, run_analyses
from macropanel.plans.job import run_job
from macropanel.results import Results
from macropanel.session import build_session
from macropanel.settings import Settings
from macropanel.sinks.charts import write_charts
from macropanel.sinks.report import write_report
from macropanel.sinks.result_tables import write_results

__all__ = [
    "Results",
    "Settings",
    "analyse_table",
    "build_session",
    "clean",
    "run_analyses",
    "run_job",
    "write_charts",
    "write_report",
    "write_results",
]
