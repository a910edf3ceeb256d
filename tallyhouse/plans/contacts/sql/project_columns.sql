-- uses: roster_contacts
SELECT first_name, last_name, email, phone1, zip FROM roster_contacts
