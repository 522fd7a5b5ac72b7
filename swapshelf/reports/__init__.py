"""The nine standard reports of the exchange."""
