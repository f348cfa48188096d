"""Sales model transformations, from raw tables to cleansed tables to a star schema."""
