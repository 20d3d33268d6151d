"""Jobs over a folder of tables (``<folder>/<name>.parquet``), one function per question.

    inputs         current readings, labels, splits, latest deployed scores
    scoring        costs, confusion, reports, ROC, thresholds of deployed models
    readings_jobs  reading, cleaning, labels, feature arrays, newest reading per vehicle
    profiling      column kinds, gaps, summaries, histograms, densities, reports
    features       imputation plans, correlation, pruning, standardisation, PCA
    modeling       prepared splits, weighted boosted trees, search, scoring, inspection list
    costs          repair-ledger cost series, exponential trend, savings
"""
