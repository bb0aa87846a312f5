"""The aging report as a table for its readers, in every language they use."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_REPORT_DATE
from ..operators.quality import require_keys
from ..session import ensure_checkpoint_dir
from ..sources.curated import run_folder
from ..sources.published import publish, read_published
from ..sources.schema import TABLES
from ..sources.tables import ErpTables, load_tables
from .report import REPORT_COLUMNS, enrich_open_items, open_items, report_ctes

LANGUAGES = ("TR", "EN")
REPORT = "aging_report"


def report_in_languages(t: ErpTables, report_date: dt.date | str = DEFAULT_REPORT_DATE,
                        languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """The report's rows once for each language, named by ``lang_code``.

    Balances are settled once; only names and labels are looked up for each language.
    """
    ensure_checkpoint_dir(t.spark)
    items = open_items(t).checkpoint()
    return reduce(DataFrame.unionByName, [
        enrich_open_items(t, items, report_date, lang).select(F.lit(lang).alias("lang_code"), *REPORT_COLUMNS)
        for lang in dict.fromkeys(languages)])


def publish_report(t: ErpTables, folder: str, report_date: dt.date | str = DEFAULT_REPORT_DATE,
                   languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Replace the report in ``folder``, unless a key is null or repeated: that would double money.

    Then ``KeyViolation`` names the table and key, and readers keep the earlier report.
    """
    require_keys({name: t.raw(name) for name in TABLES if name != "payments"})
    publish(t.spark, folder, {REPORT: report_in_languages(t, report_date, languages)})
    return read_published(t.spark, folder, REPORT)


def publish_aging_report(spark: SparkSession, location: str,
                         report_date: dt.date | str = DEFAULT_REPORT_DATE,
                         languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Publish the report of the tables under ``location`` in the shared work area; returns its rows."""
    return publish_report(load_tables(spark, location), run_folder(spark, "aging_report", location),
                          report_date, languages)


PUBLISH_AGING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{lang}' AS lang_code, * FROM (" + report_ctes().replace("'TR'", f"'{lang}'")
    + f"SELECT {', '.join(REPORT_COLUMNS)} FROM rep)" for lang in LANGUAGES)
