"""End-to-end jobs: read the inputs, run the operators and publish the outputs."""
