"""Jobs that fit models on ledger data: categories, segments, forecasts, anomalies and merchants."""
