"""The jobs: each builds one result DataFrame from landed inputs."""
