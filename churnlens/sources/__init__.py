"""Reading staged feeds and reading and writing warehouse tables."""
