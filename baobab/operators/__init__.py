"""Table operators (``DataFrame -> DataFrame``), usable with ``DataFrame.transform``."""
