"""The jobs: Silver transforms, Bronze reports, marts, joins and models, as DataFrame plans."""
