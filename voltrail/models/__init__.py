"""Models trained on telemetry. Rows stay on the cluster; only model parameters are collected to the driver."""
