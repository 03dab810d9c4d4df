"""marklink: find links between companies and brands in business text, on Spark.

Modules:
    sources     reading tables, dictionary lines and word lists; writing results
    functions   column expressions over text and token arrays
    operators   DataFrame-to-DataFrame steps (lexicons, tokeniser, recognition, curation, ...)
    plans       the jobs, composed from operators (mentions, sellers, dictionary, ...)
    streaming   continuously maintained versions of the seller and loan jobs
"""

__version__ = "0.1.0"
