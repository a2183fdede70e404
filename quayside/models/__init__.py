"""Models trained on the fleet data. Fitting runs in Spark; only coefficients leave the cluster."""
