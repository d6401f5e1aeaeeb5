"""Column-level building blocks: payload codec, exact arithmetic, calendar, bands, ids."""
