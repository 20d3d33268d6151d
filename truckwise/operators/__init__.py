"""DataFrame -> DataFrame building blocks used by the jobs.

    ordered      running totals, average ranks and exact quantiles without single-task windows
    profile      in-scan unpivot, column statistics, kinds, summaries and reports
    impute       fill plans fitted on one table and applied to any other
    correlation  pairwise Pearson and within-pair Spearman
    prune        greedy removal of one column of each strongly correlated pair
    projection   standardisation and principal components
    evaluation   decision costs, confusion, reports, ROC/AUC, threshold sweeps
    boosting     cost-weighted MLlib boosted trees, search space, tree inspection
    trend        yearly costs, exponential least-squares fits, projections and savings
"""
