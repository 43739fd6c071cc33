"""Jobs that run the models in dependency order and keep the warehouse tables up to date."""
