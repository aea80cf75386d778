"""Models trained on archived orders to target and personalize promotional emails."""
