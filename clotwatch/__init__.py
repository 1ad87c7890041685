"""clotwatch: cohort selection and time-windowed clinical features on Spark.

The package finds upcoming cancer treatment plans, derives each patient's
diagnoses, labs, vitals, medications, visits, staging and regimen around an
index date, and scores venous thromboembolism (VTE) risk with the Khorana and
EHR-CAT scorecards plus five exclusion flags.

Layout:
    sources/    declared schemas, typed reads, sinks and source checks
    functions/  column expressions (date keys, text, scoring)
    operators/  domain-free DataFrame operators (temporal joins, top-1,
                conditional aggregates, rule tables, quality checks)
    plans/      the screening stages, one module per clinical area
    streaming/  incremental jobs (latest lab per component, keyed upserts)
"""

from clotwatch.config import EXTRACT_DATE, ScreeningConfig

__all__ = ["EXTRACT_DATE", "ScreeningConfig"]
