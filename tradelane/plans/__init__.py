"""Jobs: operators wired to their sources and sinks, each a function of (spark, folder, ...)."""
