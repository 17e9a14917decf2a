"""Models trained on the telemetry. Those with a ``cutoff`` train only on data before it."""
