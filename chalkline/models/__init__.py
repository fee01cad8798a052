"""Models trained on historical activity: risk scores, forecasts, segments and recommendations."""
