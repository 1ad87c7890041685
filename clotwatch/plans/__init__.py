"""The screening stages, one module per clinical area.

Every plan's index date is the run date (``ScreeningConfig.as_of``), so each
feature is computed once per patient with literal window bounds that reach
the Parquet scan, then joined onto the cohort by patient.
"""
