"""Multi-step jobs that write tables: store, collect, load and analyse."""
