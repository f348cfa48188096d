"""Identity resolution: find CRM ids that belong to the same person."""
