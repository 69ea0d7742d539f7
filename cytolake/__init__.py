"""cytolake: cohort analytics on immune-cell count sheets, built on Spark SQL and MLlib.

Labs deliver wide count sheets (one row per sample, five population counts).
The library resolves re-deliveries, normalises the sheets into subjects,
samples and long counts, derives relative frequencies, selects cohorts,
describes distributions, compares responders with non-responders under
false-discovery-rate control, trains response classifiers, and finds immune
subtypes with PCA and k-means. Every operator takes and returns DataFrames,
so Catalyst plans each question as one distributed job.
"""

__version__ = "0.1.0"
