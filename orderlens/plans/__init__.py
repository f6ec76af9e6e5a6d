"""The analytics, as plain ``DataFrame -> DataFrame`` functions."""
