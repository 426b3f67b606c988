"""Clinical course analyses of Glasgow Coma Scale (GCS) scores and patient stays."""
