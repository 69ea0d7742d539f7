"""Study vocabulary: the populations counted on every sheet and the cohort values.

These are the literal values the trial uses; operators take them as
parameters, and this module holds the defaults in one place.
"""

# The five populations counted on every wide sheet, in sheet column order.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# The same populations in alphabetical order: the column order of pivoted matrices,
# which also decides ties when naming a cluster by its dominant population.
POPULATIONS_SORTED = tuple(sorted(POPULATIONS))

# Feature order of the forest: five percentages, then the two covariates.
FOREST_FEATURES = ("b_cell", "cd4_t_cell", "monocyte", "nk_cell", "cd8_t_cell", "age", "is_male")

# Cohort values (exact, case-sensitive).
MELANOMA = "melanoma"
MIRACLIB = "miraclib"
PBMC = "PBMC"
BASELINE_DAY = 0
RESPONDER = "yes"
NON_RESPONDER = "no"
MALE = "M"
FEMALE = "F"

# Melanoma patients on miraclib, blood samples (all time points).
TREATED_PBMC = {"condition": MELANOMA, "treatment": MIRACLIB, "sample_type": PBMC}
# Melanoma patients on miraclib, any sample type (the logistic baseline's cohort).
TREATED_ANY_TYPE = {"condition": MELANOMA, "treatment": MIRACLIB}
# The baseline cohort: treated PBMC samples taken at day 0.
BASELINE = {**TREATED_PBMC, "time_from_treatment_start": BASELINE_DAY}

# Significance level used for every flag and status.
ALPHA = 0.05
