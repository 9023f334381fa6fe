"""End-to-end jobs. Jobs that modify a store take a `Load` and are started with `Store.run`."""
