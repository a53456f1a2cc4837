"""Default date parameters for the named queries."""

from datetime import date, datetime

RUN_DATE = date(2021, 2, 1)

# Models are trained on rows dated on or before this day and evaluated on later rows.
TRAINING_CUTOFF = date(2021, 1, 3)

# History is loaded in three batches: one before each cutoff, and one for the remaining rows.
LOAD_CUTOFFS = (datetime(2020, 12, 16), datetime(2021, 1, 20))
