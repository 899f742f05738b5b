SELECT * FROM ($engagement) WHERE user_id IS NOT NULL
