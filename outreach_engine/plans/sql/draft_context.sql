SELECT cc.contact_email, cc.company, cc.contact_name, cc.title, cc.contact_linkedin_url,
  pc.summary, pc.product, pc.tags, pc.industry, pc.tone_advice, pc.alignment_reason, pc.suggested_opener,
  p.linkedin_headline, p.bio_summary, p.recent_posts, p.focus_areas
FROM company_contacts cc JOIN processed_companies pc ON cc.company = pc.company
LEFT JOIN contact_profiles p ON p.contact_email = cc.contact_email
