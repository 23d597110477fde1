"""Models trained on admissions data: risk, cost, peer grouping, forecasting and patient identity resolution."""
