"""Models trained on incident data: clustering, missing-value imputation and forecasting.

Predictive models train only on data before a cut-off, so they can be evaluated on the data after it.
"""
