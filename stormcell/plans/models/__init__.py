"""Models trained on the compacted cell master: forecasts, risk scores, traffic profiles and correlations."""
