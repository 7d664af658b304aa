"""End-to-end pipelines: the warehouse build and the nightly entry point."""
