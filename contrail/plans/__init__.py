"""Flight jobs: analytic queries, layers, checks, regression and forecasts."""
