"""Live game tables, updated incrementally by Structured Streaming as event files arrive."""
