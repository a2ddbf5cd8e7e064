"""ctrforge: click-through-rate datasets, boosted trees and AUC reports as Spark jobs.

The package turns daily impression log lines into rolling train and test sets,
downsamples old non-clicks reproducibly, builds frequency-ranked feature
vocabularies, encodes sparse examples (with LibSVM import and export), trains
boosted trees with a histogram learner written in DataFrame operations, and
reports AUC and per-segment confidence intervals.

Layout:

* ``functions``  - column expressions (token parsing, hashing, Wilson bounds, number text)
* ``sources``    - readers and writers (log days, LibSVM, predictions, CSV, vocabularies)
* ``operators``  - DataFrame-in, DataFrame-out building blocks
* ``plans``      - end-to-end jobs over a folder of tables, one per report or dataset
* ``streaming``  - Structured Streaming versions of the ingest and count jobs
"""

__version__ = "0.1.0"
