"""Tables updated incrementally from streams, and queries that replay stored input through them."""
