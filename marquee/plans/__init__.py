"""End-to-end jobs: the catalogue build, exports, and the query jobs over delivered inputs."""
