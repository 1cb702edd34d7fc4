"""DataFrame transformations used to build jobs. Chain them with ``DataFrame.transform``."""
