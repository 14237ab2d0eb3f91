"""autolot: a Spark-native warehouse for used-car classified listings.

Stored list and detail pages, or landed daily CSV files, become raw listing
rows; raw rows are conformed, parsed and upserted into a staging table keyed
on the listing link; staging loads six type-1 dimensions and an append-only
snapshot fact; the fact feeds five marts. Every step is a DataFrame job.
"""

__version__ = "0.1.0"
