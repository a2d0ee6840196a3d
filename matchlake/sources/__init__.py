"""Reading landed inputs and writing warehouse tables."""
